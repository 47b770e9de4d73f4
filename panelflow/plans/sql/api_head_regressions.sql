-- Usable polls whose head is below the greatest earlier head.
WITH u AS ({usable_polls}),
w AS (SELECT *, max(head) OVER (ORDER BY poll_time, poll_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM u)
SELECT poll_id, poll_time, head, prior_max, (prior_max - head)::BIGINT AS gap
FROM w WHERE head < prior_max
