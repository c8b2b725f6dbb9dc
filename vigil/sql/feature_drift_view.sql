-- Every detail row (order is not compared).
{feature_drift_detail}
