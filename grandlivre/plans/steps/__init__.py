"""Previews of individual audit job steps over a full ledger, with input and output side by side.

Use them to debug a line's output, or to check the effect of a mapping or rule table change
without running the job.
"""
