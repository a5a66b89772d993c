"""Models trained on a snapshot.

Predictive models take a ``cutoff`` date and train only on posts created before it, so their
predictions can be evaluated against later data.
"""
