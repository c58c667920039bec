"""Subword segmentation by Viterbi decoding over a lattice, using built-in Spark functions.

Joining a word's substrings to the piece vocabulary gives the lattice edges. The forward pass visits them by end
position, then from shortest to longest. For each end position, the ``won`` accumulator records every edge that improved
the best path to it. The best path is recovered by backtracking through the last edge recorded at each position.

The comparison depends on the model type. A unigram model maximises the sum of scores. BPE scores encode merge order,
so summing them would give different ids from those the model was trained with. For BPE, an edge is accepted if, at the
time of its merge, the current best edge and the symbol to its left span exactly that edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.piece_model import PieceModel
from starmill.operators.frames import create_local_df

# A unigram model scores an out-of-vocabulary character this far below its rarest piece.
UNKNOWN_PENALTY = 10

_EDGE_ARRAY_TYPE = "array<struct<end: int, size: int, id: int, score: double>>"


def _relax_edge_sql(edge: str, is_better: str) -> str:
    """Build SQL that adds an edge to ``won``. One character starts a new end position; longer edges must be better."""
    improved = (
        f"array_append(slice(won, 1, e.end - 1), array_append(won[e.end - 1], {edge}))"
    )
    return f"if(e.size = 1, array_append(won, array({edge})), if({is_better}, {improved}, won))"


_BEST_EDGE_SQL = "element_at(won[e.end - 1], -1)"
_PATH_SCORE_SQL = (
    "e.score + if(e.size = e.end, 0, element_at(won[e.end - e.size - 1], -1).score)"
)
_LEFT_SYMBOL_SQL = f"element_at(filter(won[e.end - {_BEST_EDGE_SQL}.size - 1], w -> w.size = 1 OR w.score >= e.score), -1)"

_UNIGRAM_STEP_SQL = _relax_edge_sql(
    f"struct(e.end, e.size, e.id, {_PATH_SCORE_SQL} AS score)",
    f"{_PATH_SCORE_SQL} >= {_BEST_EDGE_SQL}.score",
)
_BPE_STEP_SQL = _relax_edge_sql(
    "e", f"{_LEFT_SYMBOL_SQL}.size + {_BEST_EDGE_SQL}.size = e.size"
)

_BACKTRACK_SQL = f"""
    aggregate(reverse(won), cast(array() AS {_EDGE_ARRAY_TYPE}), (path, winners) ->
        if(size(path) = 0 OR winners[0].end = path[0].end - path[0].size,
           array_prepend(path, element_at(winners, -1)), path))"""


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of each distinct, non-empty ``word``. Input partitioned by word is not shuffled again.

    Decoding time is quadratic in word length.
    """
    pieces = create_local_df(
        words.sparkSession,
        model.pieces,
        {"piece": "string", "id": "int", "score": "double"},
    )
    max_piece_length = max(len(piece) for piece, _, _ in model.pieces)
    unknown_score = min(score for _, _, score in model.pieces) - UNKNOWN_PENALTY
    edge = F.struct(
        "end", "size", "id", F.coalesce("score", F.lit(unknown_score)).alias("score")
    )
    lattices = (
        words.withColumn("end", F.expr("explode(sequence(1, length(word)))"))
        .withColumn(
            "size", F.expr(f"explode(sequence(1, least(end, {max_piece_length})))")
        )
        .withColumn("piece", F.expr("substr(word, end - size + 1, size)"))
        .join(F.broadcast(pieces), "piece", "left")
        .filter("id IS NOT NULL OR size = 1")
        .groupBy(words.columns)
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )
    step_sql = _UNIGRAM_STEP_SQL if model.is_unigram else _BPE_STEP_SQL
    path_sql = f"aggregate(edges, cast(array() AS array<{_EDGE_ARRAY_TYPE}>), (won, e) -> {step_sql}, won -> {_BACKTRACK_SQL})"
    ids_sql = f"flatten(transform({path_sql}, step -> if(step.id IS NULL, {_fallback_ids_sql(model)}, array(step.id))))"
    return lattices.select(*words.columns, F.expr(ids_sql).alias("ids"))


def _fallback_ids_sql(model: PieceModel) -> str:
    """Build SQL for an out-of-vocabulary character's ids: byte fallback if available, otherwise the unknown id."""
    if model.first_byte_id is None:
        return f"array({model.unknown_id})"
    hex_bytes_sql = "regexp_extract_all(hex(substr(word, step.end, 1)), '..', 0)"
    return f"transform({hex_bytes_sql}, code -> {model.first_byte_id} + int(conv(code, 16, 10)))"
