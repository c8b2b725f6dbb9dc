-- Every metrics row (order is not compared).
{monitor_llm_agent_daily}
