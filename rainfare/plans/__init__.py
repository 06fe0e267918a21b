"""Plans: the stages of the batch job, its sinks and incremental maintenance."""
