"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; work that built-in
expressions cannot express runs on Arrow batches inside the tasks.  Tables that
a later step reads again are written below the shared checkpoint folder, so a
lost executor costs a reread, not a recomputation.
"""
