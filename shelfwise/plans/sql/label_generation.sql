-- Training features labelled by purchases at or after the cutoff.
SELECT * FROM labelled_rows
