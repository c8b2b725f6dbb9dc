-- The streamed feature detail equals the batch detail of the daily run.
{feature_drift_detail}
