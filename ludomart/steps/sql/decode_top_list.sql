SELECT * FROM top_list_ranks
