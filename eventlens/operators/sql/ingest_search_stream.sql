SELECT DISTINCT *, CAST(date_searched AS DATE) AS day FROM search_log
