SELECT id, source_id, title, date_added, n_copies FROM (SELECT min(id) AS id, title, short_description, speaker, sponsor, co_sponsor, additional_sponsor, start_time, end_time, event_type, location, description, intranet_homepage, public_site, in_daily_email, ticketed_event, ticketed_event_instructions, ad_day_one, ad_day_two, contact_name, contact_email, phone_number, rsvp_required, rsvp_date, rsvp_email_url, existing_website, policy_topics, academic_areas, geographic_regions, degrees_programs, centers_initiatives, key_terms, source, source_id, arg_min(date_added, id) AS date_added, count(*) AS n_copies
FROM catalog_events GROUP BY title, short_description, speaker, sponsor, co_sponsor, additional_sponsor, start_time, end_time, event_type, location, description, intranet_homepage, public_site, in_daily_email, ticketed_event, ticketed_event_instructions, ad_day_one, ad_day_two, contact_name, contact_email, phone_number, rsvp_required, rsvp_date, rsvp_email_url, existing_website, policy_topics, academic_areas, geographic_regions, degrees_programs, centers_initiatives, key_terms, source, source_id)
