-- The distinct openings of jobs that are neither templates nor in the placeholder department.
SELECT DISTINCT job_id, department, opening.*
FROM (SELECT *, unnest(openings) AS opening FROM job_postings)
WHERE opening IS NOT NULL AND NOT contains(lower(is_template), 'true')
    AND NOT contains(lower(department), 'container department - do not use')
