"""Models trained on basket data: classification, segmentation, forecasting and recommendation."""
