"""DuckDB SQL for the queries in `arrivals`: the expected output of each stream after processing all input."""

from snagmine.queries.classes_sql import PREDICTION_CTES, TRAINED_CTES
from snagmine.queries.similarity_sql import MESSAGE_CTES, TEMPLATE_CTES
from snagmine.queries.text_sql import CORPUS_CTES
from snagmine.queries.tracker_sql import BUG_CTES

# Start times, in epoch seconds, of the 30 sliding windows that contain sent_at.
WINDOW_STARTS = "(floor(epoch_us(sent_at) / 1e7)::BIGINT - unnest(range(30))) * 10"
WINDOW_BOUNDS = (
    "to_timestamp(start) AS window_start, to_timestamp(start + 300) AS window_end"
)

CLASSIFIED_STEPS = f"""{TRAINED_CTES}, {MESSAGE_CTES},
unseen AS (SELECT *, [msg_partition, msg_offset] AS doc, 0 AS fold FROM arrival_corpus), {PREDICTION_CTES},
classified AS (FROM unseen JOIN predictions USING (doc))"""

LATE_MESSAGES = f"""WITH {MESSAGE_CTES},
delays AS (
    SELECT msg_partition,
        epoch_us(max(sent_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset)) - epoch_us(sent_at) AS delay
    FROM messages
)
SELECT msg_partition, count(*) AS n_messages, count(*) - count(delay) AS n_untimed,
    count(*) FILTER (delay > 0) AS n_out_of_order, count(*) FILTER (delay > 300000000) AS n_late,
    max(delay) AS max_delay_us
FROM delays GROUP BY msg_partition"""

STREAM_ARCHIVE = f"WITH {MESSAGE_CTES} SELECT * FROM messages"

STREAM_OFFSET_RANGES = f"""WITH {MESSAGE_CTES}
SELECT msg_partition, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
    count(*) AS n_messages, until_offset - from_offset - n_messages AS n_skipped
FROM messages GROUP BY msg_partition"""

STREAM_CORPUS = f"WITH {MESSAGE_CTES} SELECT * FROM arrival_corpus"

STREAM_MERGE_DESCRIPTIONS = f"""WITH {BUG_CTES}, {MESSAGE_CTES}
SELECT * FROM (
    SELECT id, changed_at, what FROM firsts WHERE attr = 'short_desc'
    UNION ALL SELECT id, changed_at, what FROM arrivals WHERE what IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at NULLS LAST, what) = 1"""

STREAM_WORD_COUNTS = f"""WITH {MESSAGE_CTES},
words AS (SELECT sent_at, unnest(string_split(what, ' ')) AS word FROM arrivals WHERE sent_at IS NOT NULL)
SELECT {WINDOW_BOUNDS}, word, count(*) AS n
FROM (SELECT {WINDOW_STARTS} AS start, word FROM words WHERE word <> '') GROUP BY start, word"""

STREAM_WORD_PEAKS = f"""SELECT word, window_start, window_end, n FROM ({STREAM_WORD_COUNTS})
QUALIFY row_number() OVER (PARTITION BY word ORDER BY n DESC, window_start) = 1"""

# Assumes the message log is processed in a single micro-batch.
STREAM_CLOSED_WORD_COUNTS = f"""{STREAM_WORD_COUNTS}
HAVING (start + 600) * 1000000 <= (SELECT max(epoch_us(sent_at)) FROM words WHERE word <> '')"""

STREAM_CLASSIFY = f"""WITH {CLASSIFIED_STEPS}
SELECT msg_partition, msg_offset, id, n_known, predicted, score FROM classified"""

STREAM_CLASS_COUNTS = f"""WITH {CLASSIFIED_STEPS}
SELECT {WINDOW_BOUNDS}, predicted, count(*) AS n
FROM (SELECT {WINDOW_STARTS} AS start, predicted FROM classified WHERE sent_at NOTNULL AND predicted NOTNULL)
GROUP BY start, predicted"""

STREAM_BEST_TEMPLATE = f"""WITH {MESSAGE_CTES}, {TEMPLATE_CTES},
pairs AS (
    SELECT msg_partition, msg_offset, template_id,
        sum(n * template_tf) / sqrt(any_value(arrival_norm2) * any_value(template_norm2)) AS cosine
    FROM arrival_terms JOIN template_vectors USING (term) GROUP BY msg_partition, msg_offset, template_id
),
best AS (FROM pairs QUALIFY cosine >= max(cosine) OVER (PARTITION BY msg_partition, msg_offset) - 1e-9)
SELECT msg_partition, msg_offset, id, min(template_id) AS template_id, arg_min(cosine, template_id) AS cosine
FROM arrivals LEFT JOIN best USING (msg_partition, msg_offset) GROUP BY msg_partition, msg_offset, id"""

STREAM_UNSEEN_TERMS = f"""WITH {CORPUS_CTES}, {MESSAGE_CTES}
SELECT term, sum(n)::BIGINT AS n, count(*) AS n_messages, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM arrival_terms ANTI JOIN occurrences USING (term) GROUP BY term"""

EXACT_ARRIVAL_COUNTS = f"""WITH {MESSAGE_CTES}
SELECT term, sum(n)::BIGINT AS n FROM arrival_terms GROUP BY term"""
