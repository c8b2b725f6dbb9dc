-- The streamed metrics equal the batch metrics of the daily LLM-agent run.
{monitor_llm_agent_daily}
