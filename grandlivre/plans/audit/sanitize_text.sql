SELECT doc_id,
       regexp_replace(text, ' +', ' ', 'g').{{full_upper}}
           .regexp_replace('\A\p{Nd}+', '')
           .regexp_replace('\A[^\pL\pN_]+', '')
           .translate('ÉÔÀÈÛ', 'EOAEU')
           .regexp_replace('[^A-Za-z0-9\-{{white_space}}]', '', 'g')
           .regexp_replace('\A[{{white_space}}]+', '') AS cleaned,
       length(cleaned) AS cleaned_length
FROM documents
