"""Tables maintained incrementally by Structured Streaming.

Forum rows can arrive months late and must still be counted, so none of these jobs sets a watermark.
Their results are independent of batch boundaries, arrival order and restarts.
"""
