"""Models trained on the full trip dataset.

They are fitted from counts and sums in a small, fixed number of scans without sampling, and applied
by joining trips to the fitted tables. Estimates for sparse groups are shrunk towards those of
broader groups, which also provides a fallback for unseen stations and codes.
"""
