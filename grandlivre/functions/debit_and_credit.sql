-- Two aggregates over a column named amount.
coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(38, 2) AS debit,
coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(38, 2) AS credit
