-- uses: tags
SELECT seq, entry_no, topic_name, relevance_score, batch_date FROM tags
