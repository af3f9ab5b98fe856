-- Data-bar length of each processing fee between 1 and 4, clamped; NULL stays NULL.
SELECT _id AS doc_id,
       CASE WHEN processing_fee IS NOT NULL THEN least(greatest((processing_fee - 1) / 3.0, 0.0), 1.0) END AS bar
FROM loan_documents
