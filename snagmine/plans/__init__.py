"""End-to-end pipelines that combine sources and operators and write their results to an output directory."""
