"""Column expressions shared by the jobs: links, titles, ages, times, ids and cards."""
