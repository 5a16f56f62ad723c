SELECT * FROM labelled_tips
