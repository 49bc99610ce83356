WITH firsts AS (
    SELECT user_id, event_id, date_selected,
        row_number() OVER (PARTITION BY user_id, event_id ORDER BY id) AS place
    FROM selections WHERE selection_type = 'calendar' AND user_id <> 'anonymous'
), adds AS (
    SELECT user_id, event_id FROM firsts WHERE place = 1 AND date_selected <= TIMESTAMP '2026-03-01'
), adders AS (
    SELECT event_id, count(*) AS n FROM adds GROUP BY ALL
), upcoming AS (
    SELECT id FROM (SELECT min(id) AS id, * EXCLUDE (id, date_added) FROM catalog_events GROUP BY ALL)
    WHERE start_time > TIMESTAMP '2026-03-01'
), common AS (
    SELECT a.event_id, b.event_id AS also_id, count(*) AS common
    FROM adds a JOIN adds b USING (user_id) JOIN upcoming u ON u.id = b.event_id
    WHERE a.event_id <> b.event_id GROUP BY ALL HAVING count(*) >= 2
), scored AS (
    SELECT c.*, common * common / (x.n * y.n) AS score
    FROM common c JOIN adders x USING (event_id) JOIN adders y ON y.event_id = c.also_id
)
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY score DESC, also_id) AS rank, also_id, common, score
FROM scored QUALIFY rank <= 5
