-- Rows per label.
SELECT label, CAST(COUNT(*) AS BIGINT) AS count FROM labelled_rows GROUP BY label
