, polls AS (SELECT range AS p FROM range(1, 32)),
listeners AS (SELECT DISTINCT user_id FROM plays),
snap AS (
  SELECT l.user_id, polls.p,
         (SELECT count(*) FROM plays x WHERE x.user_id = l.user_id
            AND x.broker_time < TIMESTAMPTZ '2024-07-01 00:00:00+00' + to_days(CAST(polls.p AS INTEGER))) AS n,
         (SELECT sum(ms_played) FROM plays x WHERE x.user_id = l.user_id
            AND x.broker_time < TIMESTAMPTZ '2024-07-01 00:00:00+00' + to_days(CAST(polls.p AS INTEGER))) AS total
  FROM listeners l, polls
)
SELECT l.user_id, CAST((SELECT min(a.p) FROM snap a JOIN snap b
        ON b.user_id = a.user_id AND b.p = a.p - 6
        WHERE a.user_id = l.user_id AND a.p >= 7 AND a.n > 0 AND b.n > 0
          AND a.total IS NOT DISTINCT FROM b.total) AS INTEGER) AS settled_poll
FROM listeners l
