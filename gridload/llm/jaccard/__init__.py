"""Exact Jaccard self-join of documents on word n-grams, using set-relation skipping.

A distributed implementation of Wang, Qin, Lin, Zhang and Chang (2017):

- ``sets`` builds the shingle sets and prunes the majority that provably have no match.
- ``families`` groups highly similar sets into chunks of bounded size.
- ``bundles`` delta-encodes them against a leader and derives their overlaps from the leader's.
- ``templates`` distinguishes sets that share a template using signatures of their slots.
- ``index`` finds candidate bundles using posting lists with positional block skipping.
- ``join`` combines these stages and provides the public API.
"""
