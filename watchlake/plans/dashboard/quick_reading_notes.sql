-- uses: quick_reading
SELECT client_id, channel_id,
       CASE WHEN is_leader THEN 'O canal selecionado lidera a watchlist em inscritos.'
            WHEN subscriber_gap IS NOT NULL
            THEN 'A distância para ' || coalesce(leader_title, leader_channel_id)
                 || ', líder em inscritos, é de ' || {compact(subscriber_gap)} || '.'
       END AS size_note,
       printf('O engajamento está %s da mediana da watchlist (%.2f%%).',
              engagement_position, engagement_median * 100) AS engagement_note
FROM quick_reading
