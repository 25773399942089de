"""Trip analyses, implemented as DataFrame transformations.

Trips are counted first, so Spark can partially aggregate before the shuffle. Windows and joins then
run on those counts, which avoids data skew from high-traffic stations or codes.
"""
