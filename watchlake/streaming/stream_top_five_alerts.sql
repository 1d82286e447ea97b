-- uses: watchlist_ranking_as_listed
SELECT * EXCLUDE (subscriber_count) FROM watchlist_ranking_as_listed
WHERE status_top5 IN ('entrou', 'saiu')
