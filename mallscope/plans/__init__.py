"""Reports and jobs: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the seven raw extracts.  The functions read
them, conform and clean them as each report requires, and compose the
operators of :mod:`mallscope.operators`; nothing is computed until the caller
runs an action on the returned DataFrame.
"""
