-- Icon band of each processing fee: thresholds 1..5 at most the fee.
SELECT _id AS doc_id, processing_fee,
       CASE WHEN processing_fee IS NOT NULL THEN CAST(
           (processing_fee >= 1)::INTEGER + (processing_fee >= 2)::INTEGER + (processing_fee >= 3)::INTEGER
           + (processing_fee >= 4)::INTEGER + (processing_fee >= 5)::INTEGER AS INTEGER) END AS band
FROM loan_documents
