"""Jobs that predict delivery times with saved models and evaluate the predictions."""
