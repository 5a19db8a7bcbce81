"""Per-comparison models and de novo motif discovery."""
