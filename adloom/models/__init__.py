"""Click and conversion prediction, spend forecasting, ad segmentation and budget optimization."""
