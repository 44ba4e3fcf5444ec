"""Streaming loads and live tables that are updated as feed files arrive.

Late data is never dropped, results don't depend on arrival order, and a stream restarted on the
same warehouse resumes from its checkpoint without data loss or duplicates.
"""
