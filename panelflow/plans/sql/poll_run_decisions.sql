-- Replay of the polling schedule from cursor 0.
WITH u AS ({usable_polls}),
w AS (SELECT *, greatest(0, coalesce(max(head) OVER (ORDER BY poll_time, poll_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS cursor_before FROM u)
SELECT poll_id, poll_time, head, cursor_before, head > cursor_before AS starts_run,
       CASE WHEN head > cursor_before THEN cursor_before + 1 END::BIGINT AS first_id,
       CASE WHEN head > cursor_before THEN head END::BIGINT AS last_id,
       CASE WHEN head > cursor_before THEN head - cursor_before + 1 ELSE 1 END::BIGINT AS requests
FROM w
