"""MLlib pipelines: label indexing, training, evaluation and model export."""
