WITH {{ledger_and_maps}},
coded AS (
    SELECT *, CASE WHEN regexp_full_match(JournalLib, '\pN+') THEN doc_type ELSE JournalLib END
               AS label
    FROM ({{mapped_lines}})
)
SELECT doc_number, doc_type, header_text, coalesce(label_fr, label) AS JournalLib
FROM coded LEFT JOIN ({{latest_codes}}) ON journal_code = label
