"""Plans that analyze posts, handles and authors."""
