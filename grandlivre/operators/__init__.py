"""DataFrame transformations used to build the audit file and the reports."""
