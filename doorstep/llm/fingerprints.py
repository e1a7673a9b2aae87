"""Column expressions for Merkle trees over text. Equal root digests imply equal texts.

Each line is a paragraph. Sections use content-defined chunking: a section ends after a blank line
or a line whose digest meets the boundary condition (one in eight on average). An edit therefore
changes its own section without affecting the other sections' digests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.expressions import let, split_between, total
from doorstep.llm.frames import sanitise_text


def _digest(level: str, content: Column) -> Column:
    """Hash with a level prefix for domain separation, so text cannot collide with child digests."""
    return F.sha2(F.concat(F.lit(level), content), 256).alias("digest")


def _build_paragraph_node(line: Column, number: Column) -> Column:
    weight = F.length(line) + 1
    return F.struct(
        _digest("paragraph", line), number.alias("number"), weight.alias("weight")
    )


def _build_branch_node(level: str, children: Column, children_field: str) -> Column:
    return F.struct(
        _digest(level, F.array_join(children["digest"], "")),
        total(children["weight"]).alias("weight"),
        children.alias(children_field),
    )


def _is_section_boundary(paragraph: Column, _: Column) -> Column:
    return (paragraph["weight"] == 1) | (paragraph["digest"] < "2")


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree: a root with ``sections``, each containing ``paragraphs``.

    Every node has a SHA-256 ``digest`` and a ``weight`` (character count including line breaks).
    Paragraphs also have a zero-based line ``number``. Null text is treated as empty.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
    )
    sections = F.transform(
        split_between(paragraphs, _is_section_boundary),
        lambda group: _build_branch_node("section", group, "paragraphs"),
    )
    return let(
        sections, lambda children: _build_branch_node("root", children, "sections")
    )


def _unmatched_nodes(nodes: Column, others: Column) -> Column:
    """Return the multiset difference ``nodes - others`` by digest, removing the first matches."""

    def tag_nodes(side: Column, is_own: bool) -> Column:
        flag = F.lit(is_own).alias("is_own")
        return F.transform(
            side,
            lambda node: F.struct(
                node["digest"].alias("digest"), flag, node.alias("node")
            ),
        )

    def drop_matched(group: Column) -> Column:
        other_count = F.size(F.array_remove(group["is_own"], True))
        return F.slice(group["node"], 2 * other_count + 1, F.size(group))

    merged = F.sort_array(F.concat(tag_nodes(others, False), tag_nodes(nodes, True)))
    digest_groups = split_between(
        merged, lambda left, right: left["digest"] != right["digest"]
    )
    return F.flatten(F.transform(digest_groups, drop_matched))


def _changed_section_paragraphs(tree: Column, other: Column) -> Column:
    return F.flatten(
        _unmatched_nodes(tree["sections"], other["sections"])["paragraphs"]
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Return a struct of ``likeness`` and the ``removed`` and ``added`` paragraph numbers.

    Only branches with different digests are traversed. ``likeness`` is the fraction of both texts'
    characters that are in shared paragraphs. It is 1 only when the roots are equal; texts that
    differ only in paragraph order score just below 1.
    """

    def build_result(similarity: Column, removed: Column, added: Column) -> Column:
        return F.struct(
            similarity.alias("likeness"), removed.alias("removed"), added.alias("added")
        )

    def diff_both_ways(diff_fn, pair: Column) -> Column:
        return F.array(diff_fn(pair[0], pair[1]), diff_fn(pair[1], pair[0]))

    def diff_trees(trees: Column) -> Column:
        total_weight = total(trees["weight"])

        def summarise_edits(edits: Column) -> Column:
            shared_weight = total_weight - total(F.flatten(edits)["weight"])
            paragraph_numbers = (F.sort_array(edits[side]["number"]) for side in (0, 1))
            return build_result(shared_weight / (total_weight + 1), *paragraph_numbers)

        candidates = diff_both_ways(_changed_section_paragraphs, trees)
        edits = let(candidates, lambda pair: diff_both_ways(_unmatched_nodes, pair))
        unchanged = build_result(F.lit(1.0), F.array(), F.array())
        is_equal = trees[0]["digest"] == trees[1]["digest"]
        return F.when(is_equal, unchanged).otherwise(let(edits, summarise_edits))

    return let(F.array(old, new), diff_trees)


def fingerprint(docs: DataFrame, text: str = "text", tree: str = "tree") -> DataFrame:
    """Add a ``tree`` column containing the :func:`merkle_tree` of the ``text`` column.

    Null text is treated as empty, and long texts are not truncated. All rows and columns are
    preserved, except that an existing ``tree`` column is overwritten. No shuffle is required.
    """
    return docs.withColumn(tree, merkle_tree(sanitise_text(text)))
