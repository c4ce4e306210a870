-- For each finished project, the other projects that its firm started while it ran.
-- Joining projects to projects would pair every two of a busy firm. Instead each firm gets running totals
-- per day, at most one row for each day of the calendar, and a project subtracts two of them.
WITH days AS (
    SELECT firm_id, day, sum(n) AS n, sum(amount) AS amount
    FROM research
    LATERAL VIEW stack(2, started_on, 1, coalesce(spend, 0), ended_on, 0, CAST(0 AS decimal(18,2))) AS day, n, amount
    WHERE firm_id IS NOT NULL AND day IS NOT NULL
    GROUP BY firm_id, day
),
running AS (
    SELECT firm_id, day, n, amount, sum(n) OVER so_far AS n_through, sum(amount) OVER so_far AS amount_through
    FROM days
    WINDOW so_far AS (PARTITION BY firm_id ORDER BY day ROWS UNBOUNDED PRECEDING)
)
SELECT
    r.research_id,
    r.firm_id,
    closing.n_through - opening.n_through + opening.n - 1 AS n_started,
    CAST(
        closing.amount_through - opening.amount_through + opening.amount - coalesce(r.spend, 0) AS decimal(28,2)
    ) AS spend_started
FROM research r
JOIN running opening ON opening.firm_id = r.firm_id AND opening.day = r.started_on
JOIN running closing ON closing.firm_id = r.firm_id AND closing.day = r.ended_on
WHERE r.ended_on >= r.started_on
