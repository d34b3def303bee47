-- uses: degrees, neighbours
WITH RECURSIVE labels (page, label) USING KEY (page) AS (
    SELECT page, page FROM degrees
    UNION ALL
    SELECT dst, min(changed.label)
    FROM labels AS changed
    JOIN neighbours ON src = changed.page
    JOIN recurring.labels AS known ON known.page = dst AND changed.label < known.label
    GROUP BY dst
)
SELECT page, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM labels
