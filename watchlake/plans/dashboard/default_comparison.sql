-- uses: current_channels
SELECT client_id, h.channel_id AS highlight_channel_id,
       CASE WHEN h.place <= 5 THEN m.place WHEN m.place = h.place THEN 1 ELSE m.place + 1 END
           AS position,
       m.channel_id, m.rank
FROM current_channels h JOIN current_channels m USING (client_id)
WHERE m.place <= 4 OR m.place = greatest(h.place, 5)
