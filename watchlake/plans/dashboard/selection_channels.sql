-- uses: client_picker, current_channels, default_comparison
WITH served AS (
    SELECT selection_id, p.client_id, channel_ids,
           coalesce(c.channel_id, default_channel_id) AS highlight
    FROM dashboard_selections s
    JOIN client_picker p USING (client_name)
    LEFT JOIN current_channels c
           ON c.client_id = p.client_id AND c.channel_id = s.highlight_channel_id
    WHERE channel_count > 0
), picked AS (
    SELECT selection_id, channel_id, min(list_no) AS sort_key
    FROM (
        SELECT selection_id, client_id, unnest(channel_ids) AS channel_id,
               generate_subscripts(channel_ids, 1) AS list_no
        FROM served
    ) JOIN current_channels USING (client_id, channel_id)
    GROUP BY selection_id, channel_id
    QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY min(list_no)) <= 10
), members AS (
    SELECT selection_id, channel_id, max(sort_key) AS sort_key
    FROM (
        FROM picked
        UNION ALL SELECT selection_id, highlight, 0 FROM served
        UNION ALL SELECT selection_id, channel_id, position
        FROM served JOIN default_comparison ON highlight = highlight_channel_id
        WHERE channel_ids IS NULL
    )
    GROUP BY ALL
)
SELECT selection_id, client_id, channel_id,
       row_number() OVER (PARTITION BY selection_id ORDER BY sort_key) AS position,
       channel_id = highlight AS is_highlight
FROM members JOIN served USING (selection_id)
