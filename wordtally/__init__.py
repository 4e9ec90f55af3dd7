"""wordtally: counting and monitoring words in text, as Spark batch and streaming jobs.

Text arrives as message-bus records, files dropped into an inbox, or lines
received over TCP.  The library splits it into tokens, counts them (totals,
running counts, tumbling-window counts), raises alerts when a word is busy
again and again, and keeps the latest results in stores: a key-value store,
a result table and an output topic.  Every operator is a DataFrame -> DataFrame
function, so batch and streaming inputs share one code path.
"""

__version__ = "0.1.0"
