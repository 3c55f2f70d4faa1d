"""DataFrame-to-DataFrame operators.

Operators that read incidents accept them as stored and normalize only the text columns they use.
"""
