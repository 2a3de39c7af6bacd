"""Models trained on warehouse data: peer matching, segmentation, imputation, forecasting and risk scoring."""
