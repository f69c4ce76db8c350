-- Conversions shared among channels by what each one's removal would cost: probability
-- flows from the start of journeys through the channels, once whole and once for each
-- removed channel, until nearly all of it has converted or is lost.
WITH RECURSIVE one AS (
    SELECT * FROM (
        SELECT *, CASE WHEN gclid IS NOT NULL THEN 'google' WHEN fbclid IS NOT NULL THEN 'meta'
                       ELSE lower(utm_source) END AS channel,
               row_number() OVER (PARTITION BY session_id ORDER BY events_in_session DESC NULLS LAST,
                   distinct_id NULLS LAST, session_date NULLS LAST, session_start_at NULLS LAST,
                   session_duration_seconds NULLS LAST, click_id_from_url NULLS LAST,
                   fbclid NULLS LAST, gclid NULLS LAST, utm_source NULLS LAST,
                   utm_medium NULLS LAST, utm_campaign NULLS LAST, utm_content NULLS LAST,
                   country_code NULLS LAST, session_entry_pathname NULLS LAST,
                   has_checkout_started NULLS LAST, has_tracknow_conversion NULLS LAST) AS copy
        FROM web_sessions) WHERE copy = 1),
channels AS (
    SELECT channel, row_number() OVER (ORDER BY channel) AS c, count(*) AS sessions
    FROM one GROUP BY channel),
numbered AS (
    SELECT c, has_tracknow_conversion AS won,
           lag(c) OVER w AS c_before, lag(has_tracknow_conversion) OVER w AS won_before,
           lead(c) OVER w AS c_after
    FROM one JOIN channels ON one.channel IS NOT DISTINCT FROM channels.channel
    WINDOW w AS (PARTITION BY distinct_id
                 ORDER BY session_date, session_start_at NULLS LAST, session_id)),
-- 0 is the start, -1 a conversion, -2 a lost journey.
steps AS (
    SELECT CASE WHEN c_before IS NULL OR won_before THEN 0 ELSE c_before END AS a, c AS b FROM numbered
    UNION ALL
    SELECT c, CASE WHEN won THEN -1 ELSE -2 END FROM numbered WHERE won OR c_after IS NULL),
chances AS (
    SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS chance FROM steps GROUP BY a, b),
removed AS (SELECT c AS r FROM channels UNION ALL SELECT 0),
flow AS (
    SELECT r, 0::BIGINT AS place, 1.0::DOUBLE AS mass, 0 AS turn FROM removed
    UNION ALL
    SELECT r, b, sum(mass * chance), max(turn) + 1
    FROM flow JOIN chances ON a = place
    WHERE b <> r AND turn < 400
    GROUP BY r, b),
won AS (SELECT r, sum(mass) AS p FROM flow WHERE place = -1 GROUP BY r),
effects AS (
    SELECT channel, sessions,
           1 - coalesce((SELECT p FROM won WHERE r = c), 0) / (SELECT p FROM won WHERE r = 0) AS effect
    FROM channels)
SELECT channel, sessions, effect AS removal_effect,
       coalesce((SELECT count(*) FROM one WHERE has_tracknow_conversion)
                * effect / (SELECT sum(effect) FROM effects), 0) AS credited_conversions
FROM effects
