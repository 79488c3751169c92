"""Multi-step pipelines that write their results to an output directory."""
