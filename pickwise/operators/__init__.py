"""Table-level operators: functions from DataFrames to DataFrames.

    games        kept copies, per-copy checks and line-up keys, outcomes, compositions,
                 line-up pairing, duplicate files, unknown ids, fetch delays
    counters     pair statistics (overall, per patch), supported and top counters,
                 champion win rates, comparison with outside statistics
    teams        matchup counts, members of a key, line-up win rates, best counter
                 line-ups with names
    recommend    request validation, enemies, answers, answer documents, display rows,
                 coverage of requested enemies
    discovery    league accounts, wanted and pending downloads, progress, failures,
                 games per account, crawl expansion
    estimates    distinct-count sketches, a count-min sketch of pair games, samples
    draft_model  a win model over drafts and model-scored picks (Spark ML)
"""
