-- The Ratcliff/Obershelp score of each (probe, entry) in a table called pairs.
WITH RECURSIVE pieces(probe, entry, a, b, matched) AS (
    SELECT probe, entry, probe, entry, 0::DOUBLE FROM pairs
    UNION ALL
    -- The longest common block splits a piece into a left and a right one; each carries half of it.
    SELECT probe, entry,
           unnest([left(a, instr(a, block) - 1), substr(a, instr(a, block) + length(block))]),
           unnest([left(b, instr(b, block) - 1), substr(b, instr(b, block) + length(block))]),
           length(block) / 2
    FROM (
        SELECT *, flatten([
                   [substr(a, start, size) FOR start IN range(1, length(a) - size + 2)
                                           IF contains(b, substr(a, start, size))]
                   FOR size IN range(length(a), 0, -1)])[1] AS block
        FROM pieces
    )
    WHERE block IS NOT NULL
)
SELECT probe, entry, 2 * sum(matched) / (length(probe) + length(entry)) AS score
FROM pieces
GROUP BY probe, entry
