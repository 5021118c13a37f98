* REPLACE ((JournalLib).{{full_upper}} AS JournalLib,
           (PieceRef).{{full_upper}} AS PieceRef,
           (EcritureLib).{{full_upper}} AS EcritureLib)
