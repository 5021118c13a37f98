SELECT target, label, arg_max(text_after, turn) AS rewritten
FROM ({{rewrite_states}})
WHERE turn = 0 OR text_after <> text_before
GROUP BY ALL
