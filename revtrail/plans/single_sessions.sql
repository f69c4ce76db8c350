-- One row per web session: the export with the most events, ties to the row first in
-- ascending order of all columns, NULLs last; with its acquisition channel.
SELECT *, CASE WHEN gclid IS NOT NULL THEN 'google' WHEN fbclid IS NOT NULL THEN 'meta'
               ELSE lower(utm_source) END AS channel
FROM web_sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY events_in_session DESC NULLS LAST,
    distinct_id NULLS LAST, session_date NULLS LAST, session_start_at NULLS LAST,
    session_duration_seconds NULLS LAST, click_id_from_url NULLS LAST, fbclid NULLS LAST,
    gclid NULLS LAST, utm_source NULLS LAST, utm_medium NULLS LAST, utm_campaign NULLS LAST,
    utm_content NULLS LAST, country_code NULLS LAST, session_entry_pathname NULLS LAST,
    has_checkout_started NULLS LAST, has_tracknow_conversion NULLS LAST) = 1
