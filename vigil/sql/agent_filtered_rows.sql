-- Baseline and scoring rows of order_status_bot_v5.
WITH
{scoped_inputs}
SELECT 'baseline' AS side, request_id, agent_name, NULL::TIMESTAMP AS metric_time FROM base WHERE agent_name = 'order_status_bot_v5'
UNION ALL
SELECT 'scoring', request_id, agent_name, metric_time FROM score WHERE agent_name = 'order_status_bot_v5'
