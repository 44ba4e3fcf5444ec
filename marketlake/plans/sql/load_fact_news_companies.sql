-- uses: mentions, current_versions
SELECT seq, entry_no, company_id, relevance_score, sentiment_score, sentiment_label, batch_date
FROM mentions JOIN current_versions USING (ticker)
