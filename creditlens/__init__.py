"""creditlens: credit-risk analytics on Spark DataFrames.

The package loads related loan tables, rolls one-to-many credit and payment
histories up into one wide feature row per applicant, models monthly
repayment states as sequences and Markov chains, screens features with
distributed statistics, and trains, validates, explains and applies
default-risk classifiers in batch or on a stream.

Subpackages:
    sources    -- table loading, declared schemas, checkpoints and sinks
    functions  -- column expressions for cleaning and naming
    operators  -- reusable DataFrame -> DataFrame operators
    plans      -- the jobs, each a function of (spark, base_dir)
    streaming  -- Structured Streaming scoring
"""

__version__ = "0.1.0"
