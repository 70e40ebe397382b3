"""Small per-group graph solvers run with ``applyInPandas``.

Spark builds and aggregates the graphs (edge weights are counts over all
poses); these functions then solve one graph per group inside one task.
They are used only where a group's graph is bounded by lookup data that
does not grow with the tables: the residues of a receptor, or the
(receptor, residue) sites of a campaign.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

DAMPING = 0.85


def pagerank_fixed_point(pdf: pd.DataFrame) -> pd.DataFrame:
    """Exact PageRank of one weighted, undirected graph.

    Input columns: ``campaign, receptor, src, dst, w``; rows with null ``dst``
    only declare a node.  With N nodes, out-weight W(b) = sum of w(b, c), and
    dangling nodes (W = 0) spreading their rank evenly, the rank solves

        r = (1 - d) / N + d * (P^T r + (sum of dangling r) / N)

    which is a linear system, solved directly rather than iterated.
    Output: one row per node with ``rank`` and ``degree`` (neighbours with w > 0).
    """
    campaign, receptor = pdf["campaign"].iloc[0], pdf["receptor"].iloc[0]
    names = sorted(set(pdf["src"].dropna()) | set(pdf["dst"].dropna()))
    n = len(names)
    index = {name: i for i, name in enumerate(names)}
    weights = np.zeros((n, n))
    edges = pdf.dropna(subset=["dst"])
    edges = edges[edges["w"] > 0]
    for src, dst, w in zip(edges["src"], edges["dst"], edges["w"]):
        weights[index[src], index[dst]] += float(w)
    out_weight = weights.sum(axis=1)
    dangling = out_weight == 0
    transition = np.zeros((n, n))
    transition[~dangling] = weights[~dangling] / out_weight[~dangling, None]
    transition[dangling] = 1.0 / n
    system = np.eye(n) - DAMPING * transition.T
    rank = np.linalg.solve(system, np.full(n, (1.0 - DAMPING) / n))
    degree = (weights > 0).sum(axis=1)
    return pd.DataFrame(
        {
            "campaign": campaign,
            "receptor": receptor,
            "residue": names,
            "rank": rank,
            "degree": degree.astype("int64"),
        }
    )


def connected_components(pdf: pd.DataFrame) -> pd.DataFrame:
    """Connected components of one campaign's site graph, by union-find.

    Input columns: ``campaign, node, other`` (an edge, or ``other`` equal to
    ``node`` to declare it).  Output: ``campaign, node, root`` where ``root``
    is the smallest node of the component.
    """
    campaign = pdf["campaign"].iloc[0]
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for a, b in zip(pdf["node"], pdf["other"]):
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            if rb < ra:
                ra, rb = rb, ra
            parent[rb] = ra
    nodes = sorted(parent)
    return pd.DataFrame({"campaign": campaign, "node": nodes, "root": [find(x) for x in nodes]})
