-- uses: plan_lookups
SELECT task.*, state.is_final IS NOT NULL AS was_tried, state.http_status AS last_status
FROM plan_lookups task
LEFT JOIN latest_lookup_state state ON task.kind = state.kind AND task.title_id IS NOT DISTINCT FROM state.title_id
                                   AND task.requested_id IS NOT DISTINCT FROM state.requested_id
WHERE state.is_final IS NOT TRUE
