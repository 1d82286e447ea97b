-- uses: task_results
SELECT run_id, task_no, client_name, channel_handle, channel_result, channel_id, video_result
FROM task_results
