-- uses: articles, tags
SELECT tags.seq, entry_no, articles.seq AS linked_seq, topic_name, relevance_score
FROM tags JOIN articles ON articles.title = tags.title AND articles.batch_date <= tags.batch_date
