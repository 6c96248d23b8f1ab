"""Text-corpus operators for training-data preparation: each module is one operator over DataFrames."""
