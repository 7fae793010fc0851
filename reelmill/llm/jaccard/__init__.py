"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Two sets that meet the similarity threshold share a prefix token under *any* global token ordering. A candidate pair is
therefore verified only if its prefixes overlap under the ascending-frequency ordering and under additional hash-based
orderings (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

``shingles`` builds the sets, ``frequencies`` computes the frequency ordering, ``tiles`` joins a bounded number of sets
within a task, and ``join`` assigns the sets to tiles.
"""
