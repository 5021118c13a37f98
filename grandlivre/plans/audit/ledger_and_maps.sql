-- The usual relations under mapped_lines, for a WITH clause.
lines AS ({{ledger_lines}}), accounts AS ({{latest_accounts}}), vendors AS ({{latest_vendors}})
