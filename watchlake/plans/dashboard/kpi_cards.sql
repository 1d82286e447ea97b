-- uses: channel_snapshot_view
SELECT client_id, channel_id,
       {compact(subscriber_count)} AS subscribers_text,
       {signed(delta_subscribers)} AS subscribers_delta_text,
       {compact(view_count)} AS views_text,
       {signed(delta_views)} AS views_delta_text,
       coalesce('#' || rank || ' de ' || count(*) OVER (PARTITION BY client_id), '—')
           AS position_text,
       {signed(rank_delta)} AS rank_delta_text,
       coalesce(printf('%.2f%%', engagement_rate * 100), '—') AS engagement_text,
       coalesce(printf('%.1f/sem', videos_per_week), '—') AS cadence_text
FROM channel_snapshot_view
