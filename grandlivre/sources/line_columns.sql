doc_number, doc_type, header_text, posting_date, document_date, entry_date, gl_account,
offset_acct, reference, text, amount, assignment
