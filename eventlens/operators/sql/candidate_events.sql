WITH c AS (WITH fa AS (SELECT user_id, event_id, id, date_selected, selection_source
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, event_id ORDER BY id) AS rn
      FROM (SELECT DISTINCT id, user_id, event_id, date_selected, selection_source
            FROM selections WHERE selection_type = 'calendar'))
WHERE rn = 1 AND date_selected <= TIMESTAMP '2026-03-01 00:00:00'),
active AS (SELECT user_id FROM fa GROUP BY user_id
           HAVING count(*) >= 5 AND max(date_selected) >= TIMESTAMP '2026-02-24 00:00:00')
SELECT user_id, event_id, date_selected FROM fa WHERE user_id IN (SELECT user_id FROM active)),
u AS (SELECT id FROM (SELECT min(id) AS id, title, short_description, speaker, sponsor, co_sponsor, additional_sponsor, start_time, end_time, event_type, location, description, intranet_homepage, public_site, in_daily_email, ticketed_event, ticketed_event_instructions, ad_day_one, ad_day_two, contact_name, contact_email, phone_number, rsvp_required, rsvp_date, rsvp_email_url, existing_website, policy_topics, academic_areas, geographic_regions, degrees_programs, centers_initiatives, key_terms, source, source_id, arg_min(date_added, id) AS date_added, count(*) AS n_copies
FROM catalog_events GROUP BY title, short_description, speaker, sponsor, co_sponsor, additional_sponsor, start_time, end_time, event_type, location, description, intranet_homepage, public_site, in_daily_email, ticketed_event, ticketed_event_instructions, ad_day_one, ad_day_two, contact_name, contact_email, phone_number, rsvp_required, rsvp_date, rsvp_email_url, existing_website, policy_topics, academic_areas, geographic_regions, degrees_programs, centers_initiatives, key_terms, source, source_id) WHERE start_time > TIMESTAMP '2026-03-01 00:00:00')
SELECT event_id, count(DISTINCT user_id) AS n_users FROM c WHERE event_id IN (SELECT id FROM u) GROUP BY event_id
